"""enrichgate: account enrichment, user-directory and access analytics on Spark.

The package is a set of DataFrame-to-DataFrame transformations:

* ``sources`` reads account shards, key-list uploads and the user directory;
* ``functions`` holds column expressions (key coercion, tokens, bcrypt, text);
* ``operators`` composes them into joins, checks and aggregations;
* ``sinks`` writes JSON lines and workbooks;
* ``plans`` wires the operators into named jobs over a folder of tables;
* ``streaming`` runs the same jobs on Structured Streaming.
"""

__version__ = "0.1.0"
