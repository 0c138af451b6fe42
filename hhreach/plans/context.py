"""Shared building blocks of the jobs: inputs, profile, campaign map, sales."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hhreach.operators.attribution import attributed_sales, matched_credits
from hhreach.operators.campaigns import campaign_hierarchy, campaign_map
from hhreach.operators.exposure import exposed_households, exposed_luids
from hhreach.operators.households import household_profile
from hhreach.params import RunParams
from hhreach.sources.schema_check import require_inputs
from hhreach.sources.tables import Inputs


class RunContext:
    """Lazily built intermediate DataFrames of one run over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 params: RunParams | None = None, inputs: Inputs | None = None):
        self.spark = spark
        self.params = params or RunParams()
        self.inputs = inputs or Inputs(spark, data_dir)

    def require(self, *tables: str) -> None:
        require_inputs(self.inputs.names(tables))

    def table(self, name: str) -> DataFrame:
        return self.inputs[name]

    @property
    def feeds(self) -> list[DataFrame]:
        return [self.inputs["impressions_display"], self.inputs["impressions_dsp"]]

    @cached_property
    def profile(self) -> DataFrame:
        return household_profile(self.inputs["persons"])

    @cached_property
    def cmap(self) -> DataFrame:
        return campaign_map(self.inputs["subcampaigns"], self.inputs["campaigns"])

    @cached_property
    def hierarchy(self) -> DataFrame:
        return campaign_hierarchy(self.inputs["campaign_dim"], self.inputs["opportunities"])

    @cached_property
    def hierarchy_distinct(self) -> DataFrame:
        return campaign_hierarchy(self.inputs["campaign_dim"], self.inputs["opportunities"],
                                  distinct=True)

    @cached_property
    def sales(self) -> DataFrame:
        return attributed_sales(self.inputs["attributed_transactions"], self.cmap, self.params)

    @cached_property
    def credits(self) -> DataFrame:
        """Qualifying credits matched to campaigns, one row per match, not yet summed.

        Reports that total sales per household sum these directly, which
        skips the shuffle of grouping by all attributed-sales keys first.
        """
        return matched_credits(self.inputs["attributed_transactions"], self.cmap, self.params,
                               columns=("luid", "attributed_amount"))

    @cached_property
    def listed_sales(self) -> DataFrame:
        """Attributed sales of the listed campaign ids (no hierarchy repetition)."""
        from hhreach.operators.campaigns import select_campaigns
        return select_campaigns(self.sales, ids=self.params.campaign_ids)

    @cached_property
    def exposed(self) -> DataFrame:
        return exposed_households(self.feeds, self.params)

    @cached_property
    def exposed_luids(self) -> DataFrame:
        return exposed_luids(self.feeds, self.params)
