"""Jobs over a folder of crawl tables.

Every function named after a job takes ``(spark, folder)``, reads the tables
it needs from ``folder`` by name, writes its outputs (where it has any)
under the session's shared work folder, and returns the result DataFrame.
"""
