"""Models built on the clean tables.

Covers CPC section classification, grant lag prediction, company clustering and similarity, patent
count forecasting and topic modelling.
"""
