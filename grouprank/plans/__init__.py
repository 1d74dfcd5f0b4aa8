"""Composite jobs: one function per named report or table, each taking ``(spark, data_dir)``."""
