"""erawise: per-group summaries of wide numeric tournament data on Spark.

Raw dataset lines (plain text files, zipped drops or a live stream) are parsed
into typed records with a strict line rule, malformed lines are kept aside with
a reason, and the 50 numeric features are averaged per era, data split or
record id.  Results can be written as CSV lines, labelled text reports, or text
partitioned by event-time window, from batch or Structured Streaming input.
"""

N_FEATURES = 50

__all__ = ["N_FEATURES"]
