"""Civic service analytics on Spark.

Cleans raw city service-request exports and the tax-lot register, quarantines unusable and
duplicate rows with a reason, joins each request to its lot, and builds summary tables on where
demand is concentrated, where resolution is slow or inconsistent, which properties have repeated
problems or stand out from their peers, and which property types need the widest range of services.
"""

__version__ = "0.1.0"
