"""Dense daily time series with one row per menu, the input format for all models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.cluster import materialize, get_shuffle_partitions
from demandcast.operators.calendar import DateSpan
from demandcast.operators.menus import encode_menus, extend_dictionary
from demandcast.operators.ordering import number_rows, preceding_sum_sql
from demandcast.operators.panel import fill_gaps
from demandcast.operators.sales import DailyCounts, get_sales_span, to_unit_counts
from demandcast.settings import GAP_POLICIES, SeriesSpec

# Number of days pre-aggregated into one row before the shuffle.
_BLOCK_DAYS = 16


@dataclass(frozen=True)
class DailySeries:
    """One row per menu, covering the days from its first sale through the end of ``span``.

    ``frame`` has these columns:

    - ``menu`` and ``first_idx``, the ``time_idx`` of its first day;
    - ``days``, the length of the series;
    - ``counts``, units sold on each day, oldest first and 0 where nothing sold;
    - ``totals``, prefix sums where ``totals[n]`` is the sum of the first n counts. Summing any
      range of days then takes one subtraction.

    Row size depends on the date range rather than sales volume, so the workload is balanced:
    a menu with a third of all sales costs the same as any other. Windows are sliced from a row
    within its task and are never shuffled.

    ``lengths`` maps each length to its number of series; ``units`` is the total input quantity.
    """

    frame: DataFrame
    span: DateSpan
    lengths: Mapping[int, int]
    units: int

    @classmethod
    def of(cls, sales: DataFrame, gap_policy: str = "zero") -> DailySeries:
        """Build the series with one scan of ``sales``; ``time_idx`` starts at the first sale."""
        if gap_policy == "ffill":
            return cls.of_counts(
                fill_gaps(DailyCounts.materialized(sales)), "forward_filled"
            )
        return cls.of_counts(to_unit_counts(sales))

    @classmethod
    def of_last_days(cls, sales: DataFrame, days: int) -> DailySeries:
        """Build only the last ``days`` of each zero-filled series, truncating before the shuffle.

        Older sales become a count of 0 on the first of those days, so their menus are retained.
        """
        span = get_sales_span(sales)
        start = f"date_sub({span.last_sql}, {days - 1})"
        counts = to_unit_counts(sales).selectExpr(
            "menu",
            f"greatest(sale_date, {start}) AS sale_date",
            f"IF(sale_date < {start}, 0L, sold_quantity) AS sold_quantity",
        )
        return cls.of_counts(counts).counted_from(span.first)

    @classmethod
    def of_counts(
        cls, counts: DataFrame, quantity_col: str = "sold_quantity"
    ) -> DailySeries:
        """Build the series from non-negative counts by menu and sale_date.

        These may be stored counts, or the ``forward_filled`` column of ``fill_gaps``.
        """
        running_totals = materialize(_compute_running_totals(counts, quantity_col))
        # One row per distinct series start date.
        cohort_stats = running_totals.groupBy("first_date").agg(
            F.expr("count(*) AS menus"),
            F.expr("max(last_date) AS last_date"),
            F.expr("sum(element_at(running, -1)) AS units"),
        )
        cohorts = cohort_stats.collect()
        span = DateSpan(
            min((row.first_date for row in cohorts), default=None),
            max((row.last_date for row in cohorts), default=None),
        )
        lengths = {(span.last - row.first_date).days + 1: row.menus for row in cohorts}
        return cls(
            _extend_to_span_end(running_totals, span),
            span,
            lengths,
            sum(row.units for row in cohorts),
        )

    def counted_from(self, first_date: date | None) -> DailySeries:
        """Rebase ``time_idx`` to a model's first date, so that its fitted trend stays aligned."""
        if not (first_date and self.span.first) or first_date == self.span.first:
            return self
        shifted = F.col("first_idx") + (self.span.first - first_date).days
        frame = self.frame.withColumn("first_idx", shifted)
        return replace(self, frame=frame, span=DateSpan(first_date, self.span.last))

    def window_count(self, spec: SeriesSpec) -> int:
        """Return the number of full windows across all series."""
        return sum(
            max(length - spec.window_days + 1, 0) * menu_count
            for length, menu_count in self.lengths.items()
        )

    def menu_ids(self, existing_ids: DataFrame | None = None) -> DataFrame:
        """Return (menu, menu_id), extending ``existing_ids`` with new menus in code-point order."""
        if existing_ids is None:
            return number_rows(self.frame.select("menu"), ["menu"], "menu_id")
        menu_totals = self.frame.selectExpr("menu", "totals[days] AS units")
        return extend_dictionary(
            existing_ids.select("menu", "menu_id"), menu_totals
        ).select("menu", "menu_id")

    def with_menu_ids(self, existing_ids: DataFrame | None = None) -> DailySeries:
        """Add a ``menu_id`` column, as assigned by ``menu_ids``."""
        if existing_ids is not None:
            return replace(
                self, frame=encode_menus(self.by_menu(), self.menu_ids(existing_ids))
            )
        # Counts can be recomputed from the totals, so drop them before the sort.
        numbered = number_rows(self.frame.drop("counts"), ["menu"], "menu_id")
        return replace(
            self, frame=numbered.withColumn("counts", F.expr(_counts_sql("0")))
        )

    def by_menu(self) -> DataFrame:
        """Repartition by ``menu``, so that a join on it keeps the series balanced across tasks."""
        return self.frame.repartition(
            get_shuffle_partitions(self.frame.sparkSession), "menu"
        )

    def with_lead_in(self, days: int) -> DailySeries:
        """Left-pad each series by ``days`` days, repeating its first week backwards.

        This lets its earliest days be used as targets. Series shorter than a week are dropped.
        """
        padding_sql = f"transform(sequence({-days}, -1), day -> counts[pmod(day, 7)])"
        padding_sum_sql = (
            "aggregate(slice(lead, 1, n), 0L, (total, count) -> total + count)"
        )
        with_padding = self.frame.filter("days >= 7").selectExpr(
            "*", f"explode(array({padding_sql})) AS lead"
        )
        frame = with_padding.withColumns(
            {
                "first_idx": F.expr(f"first_idx - {days}"),
                "days": F.expr(f"days + {days}"),
                "counts": F.expr("lead || counts"),
                "totals": F.expr(
                    f"transform(array_repeat(0L, {days}) || totals, (own, n) -> own + {padding_sum_sql})"
                ),
            }
        )
        lengths = {
            length + days: count
            for length, count in self.lengths.items()
            if length >= 7
        }
        return replace(self, frame=frame.drop("lead"), lengths=lengths)

    def without_last(self, days: int) -> DailySeries:
        """Drop the last ``days`` days of each series. ``units`` still includes all input sales."""
        frame = self.frame.filter(f"days > {days}").withColumns(
            {
                "days": F.expr(f"days - {days}"),
                "counts": F.expr(f"slice(counts, 1, days - {days})"),
                "totals": F.expr(f"slice(totals, 1, days - {days} + 1)"),
            }
        )
        lengths = {
            length - days: count
            for length, count in self.lengths.items()
            if length > days
        }
        return replace(
            self, frame=frame, span=self.span.extended(-days), lengths=lengths
        )

    def last_days(self, days: int) -> DataFrame:
        """Keep at most the last ``days`` counts of each series and drop ``totals``."""
        offset_sql = f"greatest(days - {days}, 0)"
        return self.frame.withColumns(
            {
                "first_idx": F.expr(f"first_idx + {offset_sql}"),
                "days": F.expr(f"days - {offset_sql}"),
                "counts": F.expr(_counts_sql(offset_sql)),
            }
        ).drop("totals")

    def with_gap_policies(self, policies: tuple[str, ...] = GAP_POLICIES) -> DataFrame:
        """Return one row per series and ``gap_policy``, with the original counts in ``actuals``.

        ``zero`` leaves ``counts`` unchanged; ``ffill`` forward-fills the last non-zero count.
        """
        ffill_sql = """flatten(zip_with(sale_days, array_append(slice(sale_days, 2, days), days),
            (day, next_day) -> array_repeat(counts[day], next_day - day)))"""
        fill_exprs = dict(zip(GAP_POLICIES, ("counts", ffill_sql)))
        if unknown := set(policies) - set(fill_exprs):
            raise ValueError(f"unknown gap policy {sorted(unknown)}")
        stack_args = ", ".join(
            f"'{policy}', {fill_exprs[policy]}" for policy in policies
        )
        with_sale_days = self.frame.selectExpr(
            "*", "filter(sequence(0, days - 1), day -> counts[day] > 0) AS sale_days"
        )
        return with_sale_days.selectExpr(
            "menu",
            "first_idx",
            "days",
            "counts AS actuals",
            f"stack({len(policies)}, {stack_args}) AS (gap_policy, filled)",
        ).withColumnRenamed("filled", "counts")

    def by_day(self, future_days: int = 0) -> DataFrame:
        """Explode to daily (menu, time_idx, is_future, sold_quantity), plus ``future_days`` zeros."""
        explode_sql = (
            f"posexplode_outer(concat(counts, array_repeat(0L, {future_days})))"
        )
        return self.frame.selectExpr(
            "menu", "first_idx", "days", explode_sql
        ).selectExpr(
            "menu",
            "first_idx + pos AS time_idx",
            "pos >= days AS is_future",
            "col AS sold_quantity",
        )


def build_series_frame(counts: DataFrame, span: DateSpan) -> DataFrame:
    """Lazily build a ``DailySeries`` frame from daily counts with a known span."""
    return _extend_to_span_end(_compute_running_totals(counts, "sold_quantity"), span)


def _compute_running_totals(counts: DataFrame, quantity_col: str) -> DataFrame:
    """Return (menu, first_date, last_date, running), with daily cumulative units over that range.

    Tasks first pre-aggregate to one row per menu and block of days, so both shuffles move far
    fewer rows than there are daily counts.
    """
    cumsum_exprs = (
        f"sum(IF(offset <= {day}, {quantity_col}, 0L))" for day in range(_BLOCK_DAYS)
    )
    blocks = (
        counts.withColumn(
            "offset", F.expr(f"pmod(unix_date(sale_date), {_BLOCK_DAYS})")
        )
        .groupBy("menu", F.expr("unix_date(sale_date) - offset AS start"))
        .agg(
            F.expr("min(sale_date) AS first_date"),
            F.expr("max(sale_date) AS last_date"),
            F.expr(f"array({', '.join(cumsum_exprs)}) AS so_far"),
        )
        .repartition(get_shuffle_partitions(counts.sparkSession), "menu")
    )
    block_total = "element_at(so_far, -1)"
    next_start = "lead(start) OVER (PARTITION BY menu ORDER BY start)"
    blocks_with_offsets = blocks.selectExpr(
        "*",
        f"{preceding_sum_sql(block_total, ['menu'], ['start'])} AS before",
        f"coalesce({next_start} - start - {_BLOCK_DAYS}, 0) AS idle_days",
    )
    block_cumsum_sql = f"transform(so_far, n -> before + n) || array_repeat(before + {block_total}, idle_days)"
    # The date range bounds the number of blocks collected per menu. Running totals are
    # non-decreasing, so sorting them restores date order.
    running_totals_sql = f"""slice(
        sort_array(flatten(collect_list({block_cumsum_sql}))),
        pmod(unix_date(min(first_date)), {_BLOCK_DAYS}) + 1,
        datediff(max(last_date), min(first_date)) + 1)"""
    return blocks_with_offsets.groupBy("menu").agg(
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
        F.expr(f"{running_totals_sql} AS running"),
    )


def _counts_sql(offset_sql: str) -> str:
    current, previous = (
        f"slice(totals, {offset_sql} + {start}, days - {offset_sql})"
        for start in (2, 1)
    )
    return f"zip_with({current}, {previous}, (later, earlier) -> later - earlier)"


def _extend_to_span_end(running_totals: DataFrame, span: DateSpan) -> DataFrame:
    days_sql = f"(datediff({span.last_sql}, first_date) + 1)"
    padding_sql = f"array_repeat(element_at(running, -1), {days_sql} - size(running))"
    return running_totals.select(
        "menu",
        span.time_idx("first_date").alias("first_idx"),
        F.expr(f"{days_sql} AS days"),
        F.expr(f"concat(array(0L), running, {padding_sql}) AS totals"),
    ).withColumn("counts", F.expr(_counts_sql("0")))


def compute_mean_drift(
    series: DailySeries, recent_days: int = 30, min_baseline_days: int = 30
) -> DataFrame:
    """Compute each menu's shift from baseline mean to recent mean, in baseline standard deviations."""
    means = series.frame.filter(
        f"days >= {recent_days + min_baseline_days}"
    ).selectExpr(
        "menu",
        f"slice(counts, 1, days - {recent_days}) AS earlier",
        f"(totals[days] - totals[days - {recent_days}]) / {recent_days} AS recent_mean",
        f"totals[days - {recent_days}] / (days - {recent_days}) AS earlier_mean",
    )
    sum_squares_sql = (
        "aggregate(earlier, 0D, (total, count) -> total + pow(count - earlier_mean, 2))"
    )
    stats = means.selectExpr(
        "menu",
        "recent_mean",
        "earlier_mean",
        f"sqrt({sum_squares_sql} / size(earlier)) AS earlier_sd",
    )
    return stats.selectExpr(
        "*", "(recent_mean - earlier_mean) / IF(earlier_sd = 0, 1, earlier_sd) AS drift"
    )
