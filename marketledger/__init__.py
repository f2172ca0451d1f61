"""Spark-native sales analytics: producer and product revenue rankings, daily
GMV per subsidiary and a day-partitioned GMV history with incremental refresh.
"""
