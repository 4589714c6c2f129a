"""Order analytics on Spark: clean marketplace exports, report on them and keep their history."""
