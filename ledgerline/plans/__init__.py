"""Ready-made query plans of the form ``plan(spark, root)``."""
