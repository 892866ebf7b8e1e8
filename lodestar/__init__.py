"""lodestar: a Spark-native marketing warehouse.

Raw bank-marketing deliveries (customer product holdings, campaigns and
campaign contacts) are cleaned into silver tables, modelled into a star
schema (gold) and turned into dashboard metrics, all as lazy DataFrame plans.
"""
