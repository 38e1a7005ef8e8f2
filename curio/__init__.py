"""curio: research-dataset catalogue curation on Spark.

Landed repository responses become one nested table of canonical dataset
records; curation, relevance scoring, catalogue merges, download work queues
and reports are DataFrame operators over it.
"""

__version__ = "0.1.0"
