"""Spark-native analytics for multi-tenant commerce and subscription data.

The package derives a lifecycle event log from a store's operational tables,
ingests the JSON message stream of many shops into entity tables, and answers
revenue, catalogue and subscription questions per shop and across shops.
Everything is expressed with DataFrames, Spark SQL and Structured Streaming.
"""
