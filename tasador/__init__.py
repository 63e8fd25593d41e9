"""tasador: property-listing analytics on Spark.

Raw listings from a paginated search API are landed, deduplicated,
validated, compared with their geographic zone and property type, scored
for value for money and classified as opportunities, market-priced or
overvalued.  Every step is a DataFrame transformation, so Catalyst plans
the whole chain and the work runs distributed.
"""

__version__ = "0.1.0"
