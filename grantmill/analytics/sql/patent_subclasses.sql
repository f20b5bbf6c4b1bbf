-- Each patent's distinct subclasses.
SELECT DISTINCT patent_id, cpc_subclass FROM ${clean_cpc} WHERE cpc_subclass IS NOT NULL
