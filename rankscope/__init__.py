"""rankscope: Spark-native analytics for daily ranked charts.

A chart table holds one row per item, rank, market and day. The package
profiles such tables, ingests raw chart deliveries, derives rank-movement
features and classifiers, clusters markets by the mean sentence vectors of
what they chart, and measures how long items take to enter a chart and how
long they stay there (life tables, Kaplan-Meier curves, Weibull AFT models).

Every operator is a function from DataFrame to DataFrame built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down as it would for any
hand-written query.
"""

__version__ = "0.1.0"
