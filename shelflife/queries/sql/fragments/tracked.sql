(title, price, category, rating_rate, rating_count)
