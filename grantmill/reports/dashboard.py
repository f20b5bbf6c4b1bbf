"""Dashboard data, read from stored result tables only. Missing results are treated as empty."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, get, lit, posexplode, row_number

from grantmill.analytics import countries, technology
from grantmill.functions.text import short_label
from grantmill.operators.ranking import to_sort_columns, top_k_with_position
from grantmill.operators.totals import union_all
from grantmill.reports.results import NUM_REPORTING_YEARS, get_top_rows
from grantmill.schemas import RESULT_SORT_ORDER, SUMMARY_TABLE
from grantmill.sources.warehouse import Warehouse
from grantmill.tables import REPORTING_YEARS

TOP_N_RANGE = (5, 50)
LABEL_WIDTH = 40

# Display labels for the totals and the two countries being compared.
TOTAL_LABELS = {
    "total_patents": "Total Patents",
    "total_inventors": "Unique Inventors",
    "total_companies": "Unique Companies",
}
COUNTRY_LABELS = {"US": "USA", "CN": "China"}


@dataclass(frozen=True)
class Dashboard:
    """Dashboard panels filtered by a top-N limit and an inclusive year range."""

    warehouse: Warehouse
    top_n: int = 15
    years: tuple[int, int] = (2000, 2025)

    def __post_init__(self) -> None:
        if not TOP_N_RANGE[0] <= self.top_n <= TOP_N_RANGE[1]:
            raise ValueError(
                f"top_n must lie within {TOP_N_RANGE}, not at {self.top_n}"
            )
        if (
            not REPORTING_YEARS[0]
            <= self.years[0]
            <= self.years[1]
            <= REPORTING_YEARS[1]
        ):
            raise ValueError(
                f"years must be a range within {REPORTING_YEARS}, not {self.years}"
            )

    def top(self, table_name: str) -> DataFrame:
        """Return the top N rows of a leaderboard, capped at the number of rows stored."""
        return get_top_rows(self.warehouse.result, table_name, self.top_n)

    def whole(self, table_name: str) -> DataFrame:
        """Return a sorted, unfiltered result, such as ``country_race`` or ``country_leaders``."""
        return self.warehouse.result(table_name).orderBy(
            *to_sort_columns(RESULT_SORT_ORDER[table_name])
        )

    def yearly_trends(self) -> DataFrame:
        """Return grant counts for the selected years."""
        filtered_df = self.warehouse.result("yearly_trends").filter(
            col("year").between(*self.years)
        )
        return top_k_with_position(filtered_df, ["year"], NUM_REPORTING_YEARS)

    def crossover(self) -> DataFrame:
        """Return the crossover year to mark on the US vs. China chart."""
        return countries.crossover_year(self.warehouse.result("country_race"))

    def country_pie(self) -> DataFrame:
        """Return pie chart slices by country; ``Others`` excludes countries outside the top N."""
        return countries.country_pie(
            self.warehouse.result("top_countries"), among=self.top_n
        )

    def technology_pie(self) -> DataFrame:
        """Return pie chart slices by technology area."""
        return technology.technology_pie(self.warehouse.result("technology_share"))

    def technology_trends(self) -> DataFrame:
        """Return trends for the selected years, pivoted on the largest technology areas."""
        return technology.trend_matrix(
            self.warehouse.result("technology_trends"), years=self.years
        )

    def specialisation(self) -> DataFrame:
        """Return heatmap data for the major countries by technology area."""
        return technology.specialisation_matrix(
            self.warehouse.result("country_specialisation")
        )

    def charts(self) -> DataFrame:
        """Return (panel, position, label, value) for each single-series chart the filters affect."""
        truncated_name = short_label("name", LABEL_WIDTH)
        panels = {
            "top_inventors": (self.top("top_inventors"), "name", "patent_count"),
            "top_companies": (
                self.top("top_companies"),
                truncated_name,
                "patent_count",
            ),
            "top_countries": (self.top("top_countries"), "country", "patent_count"),
            "inventor_ranking": (self.top("inventor_ranking"), "name", "overall_rank"),
            "innovation_velocity": (
                self.top("innovation_velocity"),
                truncated_name,
                "velocity_ratio",
            ),
            "yearly_trends": (
                self.yearly_trends(),
                col("year").cast("string"),
                "patent_count",
            ),
            "country_pie": (self.country_pie(), "label", "patent_count"),
        }
        return union_all(
            df.select(
                lit(panel), "position", label_col, col(value_col).cast("double")
            ).toDF("panel", "position", "label", "value")
            for panel, (df, label_col, value_col) in panels.items()
        )

    def overview(self) -> DataFrame:
        """Return the panels unaffected by the filters; columns a panel does not use are null."""
        summary_df = self.warehouse.result(SUMMARY_TABLE)
        country_race_df = self._numbered("country_race")
        totals_df = summary_df.select(posexplode(array(*TOTAL_LABELS))).select(
            (col("pos") + 1).alias("position"),
            get(lit(list(TOTAL_LABELS.values())), "pos").alias("label"),
            col("col").alias("value"),
        )
        year_range_df = summary_df.select(
            posexplode(array("first_year", "last_year"))
        ).dropna()
        country_race_df = country_race_df.selectExpr(
            "*", "country AS label", "patent_count AS value"
        )
        panels = {
            "totals": totals_df,
            "year_range": year_range_df.selectExpr(
                "pos + 1 AS position", "col AS year"
            ),
            "country_race": country_race_df.replace(COUNTRY_LABELS, subset=["label"]),
            "crossover": self.crossover().selectExpr("1 AS position", "year"),
            "country_leaders": self._numbered("country_leaders").withColumnsRenamed(
                {"top_inventor": "label", "inventor_patents": "value"}
            ),
        }
        combined_df = union_all(
            df.withColumn("panel", lit(name)) for name, df in panels.items()
        )
        return combined_df.select(
            "panel", "position", "label", "country", "year", "value", "country_total"
        )

    def _numbered(self, table_name: str) -> DataFrame:
        position = row_number().over(
            Window.orderBy(*to_sort_columns(RESULT_SORT_ORDER[table_name]))
        )
        return self.warehouse.result(table_name).withColumn("position", position)
