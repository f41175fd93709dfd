"""DataFrame -> DataFrame operators of the membership analytics.

Operators take column names and business constants as keyword arguments whose
defaults are the values the reports use. They never write or print; the jobs in
``retainlens.plans`` do that.
"""
