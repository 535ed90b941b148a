{year_end_prices}
