"""A data warehouse for lending libraries, built on Apache Spark."""
