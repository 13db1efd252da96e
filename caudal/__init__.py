"""caudal: oil and gas production pipelines on Spark.

Raw production feeds land as text; the library claims them through a file
manifest, types them into bronze with lineage, cleans and merges them into
silver, summarises them into gold, and checks every layer with declarative
data tests. Every job is a DataFrame plan that Spark distributes.
"""

__version__ = "0.1.0"
