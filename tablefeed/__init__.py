"""tablefeed: refresh reference-catalog data delivered as zipped JSON, on Spark.

The package lists landing directories, unpacks archives on executors, loads
every JSON array member into a de-duplicated all-string staging table, keeps
dated snapshots of the live tables, promotes new tables, and flattens the
vehicle entity with its many-to-many configuration lookups into one wide
table. Every step is a DataFrame job; Python runs on executors only to unzip
archives and split JSON text.
"""

__version__ = "0.1.0"
