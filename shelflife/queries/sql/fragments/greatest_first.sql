title DESC NULLS LAST, price DESC NULLS LAST, category DESC NULLS LAST, description DESC NULLS LAST,
rating_rate DESC NULLS LAST, rating_count DESC NULLS LAST
