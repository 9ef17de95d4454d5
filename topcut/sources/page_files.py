"""Reader for crawler output: `pages/PAGE_ID.html` files and a `fetches` list in CSV format."""

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, pandas_udf, when

from topcut.functions.text import extract_id
from topcut.sources.files import Folder

PAGES_FOLDER = "pages"
FETCH_LIST = "fetches"
FETCH_LIST_SCHEMA = "page_id bigint, url string, fetched_at timestamp"

# RFC 4180 quoting. URLs are preserved verbatim and timestamps keep microsecond precision.
FETCH_LIST_FORMAT = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_crawl_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per listed fetch, with its file content as `html` (null if no file exists)."""
    fetches = (
        spark.read.options(mode="FAILFAST", **FETCH_LIST_FORMAT)
        .csv(f"{folder}/{FETCH_LIST}", FETCH_LIST_SCHEMA)
        .fillna({"url": ""})
    )
    page_id = extract_id(col("_metadata.file_name"), r"\A(-?\d+)\.html\z")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.html")
        .load(f"{folder}/{PAGES_FOLDER}")
        .select(page_id.alias("page_id"), col("content").cast("string").alias("html"))
    )
    pages_uri = Folder(spark, f"{folder}/{PAGES_FOLDER}").uri.replace(
        "s3a://", "s3://", 1
    )

    @pandas_udf("boolean")
    def file_exists(file_names: pd.Series) -> pd.Series:
        filesystem, pages_path = fs.FileSystem.from_uri(pages_uri)
        names_to_check = file_names.dropna()
        file_infos = filesystem.get_file_info(
            [f"{pages_path}/{name}" for name in names_to_check]
        )
        return file_names.isin(names_to_check[[info.is_file for info in file_infos]])

    # Spark's file scans skip empty files, so executors check for a file wherever `html` is null.
    is_empty_file = file_exists(
        when(col("html").isNull(), format_string("%d.html", "page_id"))
    )
    return fetches.join(files, "page_id", "left").select(
        "page_id",
        "url",
        "fetched_at",
        coalesce("html", when(is_empty_file, "")).alias("html"),
    )
