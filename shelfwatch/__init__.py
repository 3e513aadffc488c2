"""shelfwatch: price tracking of many online shops as Spark DataFrame jobs.

Captured pages or raw product cards are extracted, normalized and validated;
snapshots are kept per run; price changes are found between successive
successful runs of each shop; catalogs, run summaries, exports and alerts are
published per shop.  Every operator is a DataFrame -> DataFrame function that
handles all shops and runs in one plan.
"""

__version__ = "0.1.0"
