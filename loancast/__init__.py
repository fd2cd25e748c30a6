"""loancast: loan repayment analytics on Spark.

Profiles loan tables, builds borrower and loan features from listings, profile
snapshots, behaviour logs and repayment history, learns tag embeddings, trains a
cross-validated boosted regressor of how many days early an instalment is paid,
and turns its predictions into a repayment date and amount per loan.

Every operator is a function from DataFrames to DataFrames built from Spark SQL
expressions and MLlib, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
