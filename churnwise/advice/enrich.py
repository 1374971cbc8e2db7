"""Calling a caller-supplied advice function once per distinct prompt.

Only the rows the caller passes (predicted churners) are considered. Prompts
are deduplicated by a SHA-256 key before any call. Every reply is written to a
shared folder as soon as it arrives, so a retried task reuses the replies of
the attempt before it instead of calling again, and the replies are
checkpointed, so later actions on the result never call again.
A failing call marks only its own prompt's rows as 'error'.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import checkpoint_root, new_run_path

NOT_CONFIGURED = "Advice is not configured: no advice function was supplied."
REPLY_SCHEMA = "_pkey string, recommendations string, advice_status string"


def _caller(advice_fn, reply_dir):
    def call(batches):
        import pandas as pd
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(reply_dir)
        store.create_dir(folder)

        def reply(key, prompt):
            path = f"{folder}/{key}.json"
            if store.get_file_info(path).type == fs.FileType.File:
                with store.open_input_stream(path) as saved:
                    return json.loads(saved.read())
            try:
                answer = [str(advice_fn(prompt)).strip(), "ok"]
            except Exception as exc:
                answer = [f"{type(exc).__name__}: {exc}", "error"]
            # Under its final name a reply is always whole.
            with store.open_output_stream(path + ".part") as part:
                part.write(json.dumps(answer).encode())
            store.move(path + ".part", path)
            return answer

        for pdf in batches:
            answers = [reply(key, prompt) for key, prompt in zip(pdf["_pkey"], pdf["prompt"])]
            yield pd.DataFrame({"_pkey": pdf["_pkey"], "recommendations": [a[0] for a in answers],
                                "advice_status": [a[1] for a in answers]})

    return call


def with_advice(rows: DataFrame, advice_fn=None, prompt_col: str = "prompt", parallel_calls: int | None = None,
                reply_dir: str | None = None) -> DataFrame:
    """`rows` plus `recommendations` and `advice_status` ('ok', 'error' or
    'not_configured'). Nothing is sent when `advice_fn` is None.

    `parallel_calls` limits how many calls run at once, for services with a
    rate limit; without it the cluster's shuffle width decides. Replies are kept in
    `reply_dir`, a path or URI that all executors reach (by default a new
    folder under the session's shared folder); giving the same folder again
    reuses its replies.
    """
    if advice_fn is None:
        return (rows.withColumn("recommendations", F.lit(NOT_CONFIGURED))
                .withColumn("advice_status", F.lit("not_configured")))
    spark = rows.sparkSession
    checkpoint_root(spark)
    keyed = rows.withColumn("_pkey", F.sha2(F.col(prompt_col), 256))
    prompts = keyed.select("_pkey", F.col(prompt_col).alias("prompt")).dropDuplicates(["_pkey"])
    width = parallel_calls or int(spark.conf.get("spark.sql.shuffle.partitions"))
    replies = (prompts.repartition(width, "_pkey")
               .mapInPandas(_caller(advice_fn, reply_dir or new_run_path(spark, "advice")), REPLY_SCHEMA)
               .checkpoint())
    return keyed.join(replies, "_pkey", "left").drop("_pkey")
