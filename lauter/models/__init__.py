"""Models trained on the listings to impute missing values and detect duplicates."""
