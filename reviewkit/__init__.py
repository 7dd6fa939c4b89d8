"""reviewkit: review analytics on Spark.

Conforms business listings and reviews from a maps platform (source tag ``G``)
and a review site (source tag ``Y``) into common tables, loads them
incrementally without repeating stored rows, profiles their quality, labels
sentiment, fits topics and reports on categories, ratings and brands.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, joins, aggregations, MLlib stages and Structured Streaming.
"""

BRAND = "Zentrova Beauty"
SENTINEL_PLACE = "Sin Valores"
