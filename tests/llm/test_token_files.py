"""Token files in any folder that Spark names, read in parallel."""

from __future__ import annotations

from eventide.llm import token_files


def test_addresses_and_tasks_of_token_files(spark, tmp_path):
    assert token_files.arrow_uri("s3a://bucket/a s3a://") == "s3://bucket/a s3a://"
    assert token_files.arrow_uri("hdfs://host/a") == "hdfs://host/a"
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('word ', 20) as text")
    files = token_files.write_token_files(docs, f"file://{tmp_path}")
    assert token_files.read_documents(files).rdd.getNumPartitions() == files.count()
    empty = token_files.write_token_files(docs.limit(0), f"file://{tmp_path}/none")
    assert token_files.read_documents(empty).collect() == []
