"""DataFrame operators that Spark lacks, or whose built-in versions don't handle data skew."""
