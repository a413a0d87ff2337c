"""starforge: a Spark-native retail warehouse.

Loads raw CRM and ERP extracts into typed bronze tables, cleans them into
silver tables, publishes a star schema (customer and product dimensions and a
sales fact) with dense surrogate keys, runs data-quality checks on every
layer and reports on customers, products and sales trends.

Every step is a ``DataFrame -> DataFrame`` operator built from Spark
built-ins, so Catalyst can prune, push down and plan the whole pipeline.
"""

from starforge.session import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
