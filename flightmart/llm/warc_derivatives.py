"""Derive metadata records (WAT) and plain-text conversion records (WET) from WARC response records."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flightmart.llm.tasks import prepare_workers, slice_bounds
from flightmart.llm.warc import (
    get_header_field,
    format_warc_digest,
    read_warc,
    with_header,
    write_warc,
)
from flightmart.llm.web_pages import PAGE_SCHEMA, read_response

METADATA_SUFFIX = "warc.wat.gz"
CONVERSION_SUFFIX = "warc.wet.gz"

_WARC_FIELD = r"\n([^\s:]+):[ \t]*([^\r\n]*(?:\r?\n[ \t][^\r\n]*)*)"


def build_derivatives(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Write WAT and WET files for the WARC files under ``input_path`` to a new directory, and return the manifest.

    Runs in a single pass without a shuffle: each task reads its files and writes one WAT and one WET file.
    """
    suffix = F.when(F.col("type") == "metadata", METADATA_SUFFIX).otherwise(
        CONVERSION_SUFFIX
    )
    return write_warc(derive_records(read_warc(spark, input_path)), output_dir, suffix)


def derive_records(records: DataFrame) -> DataFrame:
    """Return the ``type``, ``header`` and ``block`` of the records derived from each response record.

    A ``metadata`` record contains JSON with all WARC and HTTP headers of the response, its block and payload digests,
    whether they match the declared SHA-1 digests, and the page's title and links. A ``conversion`` record contains
    the full visible text, which may be empty. A response that cannot be read as text has no conversion record, and
    its metadata gives the reason. Both records reference the response and each other.

    Record ids are derived from the response header, so reruns are deterministic and duplicate responses produce
    duplicate records. A null block is treated as empty. Non-response records, rows with a null header and extra
    columns are ignored. Empty input produces empty output.
    """
    responses = _parse_responses(records)
    has_text = F.col("page.text").isNotNull()
    metadata = _build_record(
        "metadata",
        F.when(has_text, F.col("conversion_id")),
        "application/json",
        _build_metadata_json(),
    )
    conversion = _build_record(
        "conversion",
        F.col("metadata_id"),
        "text/plain; charset=utf-8",
        F.col("page.text"),
    )
    derived = responses.select(
        "source_id",
        "target_uri",
        "date",
        "payload_digest",
        F.inline(F.slice(F.array(metadata, conversion), 1, has_text.cast("int") + 1)),
    )
    header_fields = {
        "WARC-Type": "type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "source_id",
        "WARC-Source-Payload-Digest": "payload_digest",
        "WARC-Sibling-Record-ID": "sibling_id",
        "Content-Type": "content_type",
    }
    output_df = with_header(
        derived, {name: F.col(column) for name, column in header_fields.items()}
    )
    return output_df.select("type", "header", "block")


def _parse_responses(records: DataFrame) -> DataFrame:
    prepare_workers(records.sparkSession)
    page_type = to_arrow_type(DataType.fromDDL(PAGE_SCHEMA))

    @F.arrow_udf(PAGE_SCHEMA)
    def read_pages(blocks: pa.Array) -> pa.Array:
        batches = (blocks[bounds].to_pylist() for bounds in slice_bounds(blocks))
        return pa.concat_arrays(
            [pa.array(map(read_response, batch), page_type) for batch in batches]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each downstream filter.
    page = read_pages.asNondeterministic()("block")
    return (
        records.where(F.lower(get_header_field("WARC-Type")) == "response")
        .select("header", F.coalesce("block", F.lit(b"")).alias("block"))
        .withColumn("page", page)
        .select(
            "header",
            "page",
            F.sha1("block").alias("block_sha1"),
            F.sha1(F.expr("substring(block, page.head_length + 1)")).alias(
                "payload_sha1"
            ),
            *(
                _record_id(record_type).alias(f"{record_type}_id")
                for record_type in ("metadata", "conversion")
            ),
        )
        .withColumns(
            {
                "source_id": get_header_field("WARC-Record-ID"),
                "target_uri": get_header_field("WARC-Target-URI"),
                "date": get_header_field("WARC-Date"),
                "block_digest": format_warc_digest("block_sha1"),
                "payload_digest": format_warc_digest("payload_sha1"),
                "stated_block_digest": F.upper(get_header_field("WARC-Block-Digest")),
                "stated_payload_digest": F.upper(
                    get_header_field("WARC-Payload-Digest")
                ),
            }
        )
    )


def _record_id(record_type: str) -> Column:
    """Build a name-based UUID from the record type and the response header."""
    digest = F.md5(F.concat(F.lit(record_type), "header"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record(
    record_type: str, sibling_id: Column, content_type: str, content: Column
) -> Column:
    return F.struct(
        F.lit(record_type).alias("type"),
        F.col(f"{record_type}_id").alias("record_id"),
        sibling_id.alias("sibling_id"),
        F.lit(content_type).alias("content_type"),
        content.cast("binary").alias("block"),
    )


def _build_metadata_json() -> Column:
    names, values = (
        F.regexp_extract_all("header", F.lit(_WARC_FIELD), group) for group in (1, 2)
    )
    return F.to_json(
        F.struct(
            F.arrays_zip(names.alias("name"), values.alias("value")).alias(
                "warc_headers"
            ),
            "block_digest",
            _digest_matches("block").alias("block_intact"),
            "payload_digest",
            _digest_matches("payload").alias("payload_intact"),
            *(
                f"page.{name}"
                for name in ("status", "http_headers", "title", "links", "problem")
            ),
        )
    )


def _digest_matches(digest_type: str) -> Column:
    """Check the declared SHA-1 digest (base32 or hex) against the computed one, or return null if none is declared."""
    declared = F.col(f"stated_{digest_type}_digest")
    computed = (
        F.upper(f"{digest_type}_digest"),
        F.upper(F.concat(F.lit("sha1:"), f"{digest_type}_sha1")),
    )
    return F.when(declared.startswith("SHA1:"), declared.isin(*computed))
