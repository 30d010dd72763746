"""premiumlake: a Spark-native ETL and star-schema warehouse for life-insurance premium payments.

Daily regional CSV extracts (stored as a table of text lines) are parsed by their own headers,
cleaned, conformed to one typed canonical payment record, quality-checked and loaded into a
star schema, from which premium, punctuality and late-fee reports are produced.  Every stage is
a plain DataFrame-to-DataFrame function so that Catalyst plans the whole chain at once.
"""

__version__ = "0.1.0"
