"""ratelens: Spark-native analytics for hotel price offers.

The library enriches crawled price offers, picks the best discount per offer
group, builds normalised price-profile matrices, trains and scores
discount-code classifiers and groups hotels with Ward clustering.  Every
operator is a DataFrame transformation that runs on a Spark cluster.
"""

__version__ = "0.1.0"
