"""General-purpose DataFrame operators that Spark lacks or that need to handle data skew."""
