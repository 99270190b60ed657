"""ledgerlens: retail-banking risk and customer analytics as Spark jobs.

Transactions, customers, accounts, loans, payments, balances and digital
activity are turned into fraud, credit-risk, churn and segmentation results
and into the report queries built on them.  Every job is a Spark DataFrame /
Spark SQL / MLlib / Structured Streaming plan; only bounded results (model
metadata, top-k lists, one-row summaries) ever reach the Spark driver.

Layout:
  sources/    reading the banking tables, writing snapshots, score tables, registry
  functions/  column expressions: tiers, encodings, flags, guarded ratios
  operators/  reusable DataFrame operators: row resolution, velocity windows,
              histograms, evaluation, sampling, isolation forest, clustering
  plans/      end-to-end jobs: feature tables, reports, model training and scoring
  streaming/  Structured Streaming jobs over the raw transaction feed
"""

from ledgerlens.session import get_session

__all__ = ["get_session"]
