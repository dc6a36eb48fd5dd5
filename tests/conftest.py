from tests.fixtures import medium_tables, small_tables, spark, strained

__all__ = ["medium_tables", "small_tables", "spark", "strained"]
