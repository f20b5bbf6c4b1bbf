"""Explicit schemas for the raw feeds, clean tables and result tables.

IDs are always strings, so ``020000007`` and ``20000007`` remain distinct patents.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DATE = DateType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def with_line_no(schema: StructType) -> StructType:
    """Prepend ``line_no``, a record's position within its batch, to a feed schema."""
    return StructType([StructField("line_no", LONG), *schema.fields])


FEED_SCHEMAS = {
    "patent_feed": columns(
        patent_id=TEXT,
        patent_type=TEXT,
        patent_date=TEXT,
        patent_title=TEXT,
        num_claims=INT,
        withdrawn=INT,
    ),
    "abstract_feed": columns(patent_id=TEXT, patent_abstract=TEXT),
    "application_feed": columns(patent_id=TEXT, filing_date=TEXT),
    "inventor_feed": columns(
        patent_id=TEXT,
        inventor_id=TEXT,
        inventor_sequence=INT,
        disambig_inventor_name_first=TEXT,
        disambig_inventor_name_last=TEXT,
        gender_code=TEXT,
        location_id=TEXT,
    ),
    "assignee_feed": columns(
        patent_id=TEXT,
        assignee_id=TEXT,
        assignee_sequence=INT,
        disambig_assignee_organization=TEXT,
        disambig_assignee_individual_name_first=TEXT,
        disambig_assignee_individual_name_last=TEXT,
        assignee_type=INT,
        location_id=TEXT,
    ),
    "location_feed": columns(
        location_id=TEXT, disambig_city=TEXT, disambig_state=TEXT, disambig_country=TEXT
    ),
    "cpc_feed": columns(
        patent_id=TEXT,
        cpc_sequence=INT,
        cpc_section=TEXT,
        cpc_class=TEXT,
        cpc_subclass=TEXT,
        cpc_group=TEXT,
        cpc_type=TEXT,
    ),
}

# Source file names used by the patent office.
FEED_FILES = {
    "patent_feed": "g_patent.tsv",
    "abstract_feed": "g_patent_abstract.tsv",
    "application_feed": "g_application.tsv",
    "inventor_feed": "g_inventor_disambiguated.tsv",
    "assignee_feed": "g_assignee_disambiguated.tsv",
    "location_feed": "g_location_disambiguated.tsv",
    "cpc_feed": "g_cpc_current.tsv",
}

# Feeds that arrive after the seven main feeds: corrected grant records, unparsed grant records, and
# the physical lines of an abstracts file.
SUPPLEMENTAL_FEED_SCHEMAS = {
    "patent_updates": FEED_SCHEMAS["patent_feed"],
    "patent_lines": columns(raw_text=TEXT),
    "abstract_lines": columns(raw_text=TEXT),
}

CLEAN_TABLE_SCHEMAS = {
    "patents": columns(
        patent_id=TEXT,
        title=TEXT,
        abstract=TEXT,
        filing_date=DATE,
        grant_date=DATE,
        year=INT,
        patent_type=TEXT,
        num_claims=INT,
    ),
    "inventors": columns(
        inventor_id=TEXT,
        name=TEXT,
        country=TEXT,
        city=TEXT,
        state=TEXT,
        gender_code=TEXT,
    ),
    "patent_inventors": columns(
        patent_id=TEXT, inventor_id=TEXT, inventor_sequence=INT
    ),
    "companies": columns(company_id=TEXT, name=TEXT, assignee_type=INT, country=TEXT),
    "patent_companies": columns(patent_id=TEXT, company_id=TEXT, assignee_sequence=INT),
    "cpc_classifications": with_line_no(FEED_SCHEMAS["cpc_feed"]).add(
        "technology_area", TEXT
    ),
}

# Sort order within each file of a link table. Clustering equal IDs improves compression, both in
# the files and in downstream shuffles.
LINK_SORT_ORDER = {
    "patent_inventors": ("inventor_id", "patent_id"),
    "patent_companies": ("company_id", "patent_id"),
}

# Patent fields that an incremental batch can provide.
GRANT_RECORD_SCHEMA = columns(
    patent_id=TEXT, title=TEXT, grant_date=DATE, patent_type=TEXT, num_claims=INT
)

RESULT_TABLE_SCHEMAS = {
    "top_inventors": columns(
        inventor_id=TEXT, name=TEXT, country=TEXT, patent_count=LONG
    ),
    "top_companies": columns(
        company_id=TEXT, name=TEXT, country=TEXT, patent_count=LONG
    ),
    "top_countries": columns(country=TEXT, patent_count=LONG),
    "yearly_trends": columns(year=INT, patent_count=LONG),
    "patent_leads_preview": columns(
        patent_id=TEXT,
        title=TEXT,
        year=INT,
        inventor_name=TEXT,
        inventor_country=TEXT,
        company_name=TEXT,
    ),
    "country_leaders": columns(
        inventor_id=TEXT,
        top_inventor=TEXT,
        country=TEXT,
        inventor_patents=LONG,
        country_total=LONG,
    ),
    "inventor_ranking": columns(
        inventor_id=TEXT,
        name=TEXT,
        country=TEXT,
        patent_count=LONG,
        overall_rank=LONG,
        rank_in_country=LONG,
        pct_of_all=DOUBLE,
    ),
    "innovation_velocity": columns(
        name=TEXT, recent_patents=LONG, historical_patents=LONG, velocity_ratio=DOUBLE
    ),
    "country_race": columns(year=INT, country=TEXT, patent_count=LONG),
    "technology_share": columns(technology_area=TEXT, patent_count=LONG),
    "country_specialisation": columns(country=TEXT, technology_area=TEXT, patents=LONG),
    "technology_trends": columns(year=INT, technology_area=TEXT, patent_count=LONG),
}

# Dataset-level totals, stored alongside the result tables.
SUMMARY_TABLE = "dataset_summary"
SUMMARY_SCHEMA = columns(
    total_patents=LONG,
    total_inventors=LONG,
    total_companies=LONG,
    first_year=INT,
    last_year=INT,
)

# Sort order for displaying and exporting each result; a leading minus means descending.
RESULT_SORT_ORDER = {
    "top_inventors": ("-patent_count", "inventor_id"),
    "top_companies": ("-patent_count", "company_id"),
    "top_countries": ("-patent_count", "country"),
    "yearly_trends": ("year",),
    "patent_leads_preview": (
        "patent_id",
        "inventor_name",
        "inventor_country",
        "company_name",
    ),
    "country_leaders": ("-country_total", "country", "inventor_id"),
    "inventor_ranking": ("-patent_count", "inventor_id"),
    "innovation_velocity": ("-velocity_ratio", "name"),
    "country_race": ("year", "country"),
    "technology_share": ("-patent_count", "technology_area"),
    "country_specialisation": ("country", "technology_area"),
    "technology_trends": ("year", "technology_area"),
}
