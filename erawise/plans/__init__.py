"""Queries and batch jobs over the tournament tables, with reference SQL in sql/."""
