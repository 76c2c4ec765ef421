"""Serve predictions for a stream of forecast requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.operators.mean_models import MeanModel
from shelfcast.panel import SERIES_KEYS
from shelfcast.sources.commits import has_commits
from shelfcast.sources.location import Location
from shelfcast.sources.schemas import get_schema_ddl
from shelfcast.streaming.job import StreamJob

_RESPONSE_COLUMNS = ("id", "date", *SERIES_KEYS, "sales")


class ForecastServingJob(StreamJob):
    """Score a ``forecast_requests`` stream. Spark's file sink appends each prediction exactly once."""

    def __init__(self, folder: Location, history: DataFrame):
        """Fit the hierarchical mean model on ``history`` on the first run. Restarts load the saved model."""
        super().__init__(folder)
        model_location = folder / "model"
        self.model = (
            MeanModel.load(model_location)
            if has_commits(model_location)
            else MeanModel.fit(history).save(model_location)
        )
        self.answers = folder / "answers"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        predictions_df = self.model.predict(stream).select(*_RESPONSE_COLUMNS)
        return predictions_df.writeStream.format("parquet").option(
            "path", self.answers.path
        )

    def result(self) -> DataFrame:
        return (
            self.folder.spark.read.schema(get_schema_ddl("daily_sales"))
            .parquet(self.answers.path)
            .select(*_RESPONSE_COLUMNS)
        )
