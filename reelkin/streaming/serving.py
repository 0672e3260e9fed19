"""Score streaming baskets and requests against a frozen model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelkin.recommender.scoring import DEFAULT_TOP_K, serve_requests, recommend_baskets
from reelkin.recommender.store import load_model
from reelkin.sources.parquet import read_parquet, store_parquet
from reelkin.streaming.job import StreamJob, UpsertJob


class BasketScoring(StreamJob):
    """Append the top ``k`` recommendations for each new basket, writing one partition per batch."""

    schema = "basket_id bigint, movie_id bigint, score double, rank int"

    def __init__(
        self, spark: SparkSession, folder: str, model_dir: str, k: int = DEFAULT_TOP_K
    ):
        super().__init__(spark, folder)
        self.model = load_model(spark, model_dir)
        self.k = k

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.append)

    def append(self, baskets_df: DataFrame, batch_id: int) -> None:
        recommendations_df = recommend_baskets(self.model, baskets_df, self.k)
        store_parquet(
            recommendations_df, f"{self.folder}/lists/batch={batch_id}", self.schema
        )

    def result(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/lists", self.schema).drop(
            "batch"
        )


class RequestAnswering(UpsertJob):
    """Maintain the recommendations for the latest request of each user in the model."""

    table_name = "lists"
    schema = (
        "user_id bigint, movie_id bigint, request_id bigint, score double, rank int"
    )
    key = ("user_id", "movie_id")

    def __init__(self, spark: SparkSession, folder: str, model_dir: str):
        super().__init__(spark, folder)
        self.model = load_model(spark, model_dir)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        latest_request = F.max(
            F.struct("requested_at", "request_id", "max_count")
        ).alias("latest")
        user_requests_df = stream_df.filter(F.col("user_id").isNotNull())
        return (
            user_requests_df.groupBy("user_id")
            .agg(latest_request)
            .select("user_id", "latest.*")
        )

    def merge(self, batch_df: DataFrame, version: int) -> None:
        existing_df = self.table.read(
            before=version, matching=batch_df.select("user_id")
        )
        self.table.replace(version, existing_df, serve_requests(self.model, batch_df))
