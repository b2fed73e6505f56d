"""Bank and UPI statement analytics on Spark.

Landed statement lines of many accounts become a typed, de-duplicated ledger;
each row gets a spending category and a merchant; the ledger feeds monthly
spend, savings, merchant rankings, outlier detection, running balances and
report tables. Every operator is a lazy DataFrame transformation made of Spark
built-ins.
"""

__version__ = "0.1.0"
