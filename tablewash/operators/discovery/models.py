"""Query caller-supplied language models for rules. Models only receive prompts and have no access to rows."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame

from tablewash.functions.sql import array, literal

# Takes a prompt and returns the response. It runs on executors, so it must be picklable.
Model = Callable[[str], str]


def query_models(
    prompts_df: DataFrame,
    models: Mapping[str, Model],
    *,
    max_concurrent: int = 4,
    attempts: int = 3,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Send every prompt to every model, using at most ``max_concurrent`` tasks.

    Returns ``reply_id``, ``model_name``, ``column_name``, ``response``, ``error`` and ``replied_at``. A
    call that exhausts its retries yields a null response and the error instead of failing the job. Every
    evaluation of the result calls the models again, so write it once and read it back.
    """
    if not models:
        raise ValueError("at least one model is needed")
    clients = dict(models)

    def call_with_retry(model_name: str, prompt: str) -> tuple[str | None, str | None]:
        error = None
        for attempt in range(attempts):
            time.sleep(backoff_seconds * (2**attempt - 1))
            try:
                response = clients[model_name](prompt)
            except Exception as exc:
                error = repr(exc)
            else:
                return (
                    (response, None)
                    if isinstance(response, str)
                    else (None, f"not text: {type(response).__name__}")
                )
        return None, error

    def query_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = pd.DataFrame(
                map(call_with_retry, batch["model_name"], batch["prompt"]),
                columns=["response", "error"],
            )
            yield batch[["model_name", "column_name"]].reset_index(drop=True).join(
                results
            )

    requests_df = prompts_df.selectExpr(
        f"explode({array(map(literal, clients))}) AS model_name",
        "column_name",
        "prompt",
    )
    responses_df = requests_df.repartition(
        max_concurrent, "model_name", "column_name"
    ).mapInPandas(
        query_batches,
        "model_name string, column_name string, response string, error string",
    )
    reply_id = "shiftrightunsigned(xxhash64(model_name, column_name), 1) AS reply_id"
    return responses_df.selectExpr(reply_id, "*", "localtimestamp() AS replied_at")
