"""jobsight: job-postings analytics on Spark.

Profiles and cleans raw job postings, normalises their nested JSON categories into
jobs / categories / bridge tables, enriches postings with experience levels and
industries, removes salary outliers and builds salary, sector and status reports.
Every operator is a DataFrame -> DataFrame (or Column -> Column) function built from
Spark's own expressions, so Catalyst plans and Tungsten executes all of the work.
"""

__version__ = "0.1.0"
