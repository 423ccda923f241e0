"""shelfwise: sales analytics for consignment shops and craft fairs on Spark.

The package turns landed shop reports (mail, web pages, workbooks) into a
sales store, keeps a fair payment ledger from seller chat messages, and
reports revenue by shop, day, month, product, fair and payment type.  Every
job is a DataFrame → DataFrame plan so Catalyst can prune, push down and
pick join strategies; Python runs on executors only for per-document
decoding (MIME, HTML, XLSX) and for the chat session fold.
"""

__version__ = "0.1.0"
