"""Run batch inference on a column with a caller-supplied text model.

A model is any text-to-text function or a ``BatchModel``. Callers pass a loader function that returns the
model, so that weights and connections are initialized on the executors, once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct

from selvedge.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Session config key for the number of parallel model or encoder tasks. Defaults to one per core.
MODEL_TASKS = "spark.selvedge.modelTasks"
# Fallback response for a failed step.
UNAVAILABLE_MESSAGE = "This specialist could not answer. Please try again."


@dataclass(frozen=True)
class BatchModel:
    """A model that completes a batch of up to ``size`` prompts per call."""

    complete: Callable[[list[str | None]], Sequence[str]]
    size: int = 64


TextModel = Callable[[str | None], str] | BatchModel
ModelLoader = Callable[[], TextModel]
# (output, None) on success, or (None, error) on failure.
_InferenceResult = tuple[str | None, str | None]


@dataclass(frozen=True)
class PromptStep:
    """A prompt chain step: its output column, instruction and the upstream steps whose responses it uses."""

    output: str
    instruction: str
    builds_on: tuple[PromptStep, ...] = ()

    @property
    def title(self) -> str:
        return self.output.replace("_", " ").capitalize()


def load_echo_model() -> TextModel:
    """Return a dry-run model that echoes its input and raises on null or empty input."""

    def echo(text: str | None) -> str:
        if not text:
            raise ValueError("there is no text to echo")
        return text

    return echo


def load_placeholder_writer() -> TextModel:
    """Return an offline stub model that responds with a placeholder naming the prompt's subject and instruction."""

    def generate_placeholder(prompt: str) -> str:
        subject = prompt.partition("\n")[0]
        instruction = prompt.rpartition("\n")[2]
        return f"[Placeholder] {subject} | To do: {instruction}"

    return generate_placeholder


def repartition_for_inference(df: DataFrame) -> DataFrame:
    """Repartition evenly before inference. Spark sizes partitions by bytes, which does not reflect inference cost."""
    spark = df.sparkSession
    return df.repartition(
        int(spark.conf.get(MODEL_TASKS, str(spark.sparkContext.defaultParallelism)))
    )


def run_inference(
    df: DataFrame, text_col: Column | str, load_model: ModelLoader
) -> DataFrame:
    """Run the model on every row and add ``output``, ``failed`` and ``error``. Failures are isolated per row."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            yield pa.array(
                _infer_in_batches(model, batch.to_pylist()),
                _string_struct("output", "error"),
            )

    return (
        repartition_for_inference(df)
        .withColumn("_reply", _model_udf(run, "output", "error")(text_col))
        .selectExpr(
            "*", "_reply.output", "_reply.error IS NOT NULL AS failed", "_reply.error"
        )
        .drop("_reply")
    )


def run_prompt_chain(
    df: DataFrame, facts_by_step: Mapping[PromptStep, Column], load_model: ModelLoader
) -> DataFrame:
    """Run the prompt steps in order on every row and add a response column for each step.

    A step's prompt consists of its facts, its upstream steps' responses and its instruction. A response is null
    if and only if its facts are null. Errors and blank responses are retried once; if the retry fails, the response
    is ``UNAVAILABLE_MESSAGE`` and the cause is recorded in ``model_errors``, which is otherwise null.
    """
    steps = list(facts_by_step)
    output_cols = [*(step.output for step in steps), "model_errors"]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            yield pa.array(
                _run_steps(model, steps, batch.to_pylist()),
                _string_struct(*output_cols),
            )

    facts_struct = struct(
        *(column.alias(step.output) for step, column in facts_by_step.items())
    )
    results = repartition_for_inference(df).withColumn(
        "_answers", _model_udf(run, *output_cols)(facts_struct)
    )
    return results.select("*", "_answers.*").drop("_answers")


def _run_steps(
    model: TextModel, steps: Sequence[PromptStep], facts: list[dict]
) -> list[dict]:
    """Return the responses for each row. Each step runs across all rows so that its prompts can be batched."""
    responses = [{} for _ in facts]
    errors = [{} for _ in facts]

    def build_prompt(step: PromptStep, row_index: int) -> str:
        row_responses = responses[row_index]
        context = [
            f"{dep.title}: {row_responses[dep.output]}"
            for dep in step.builds_on
            if dep.output in row_responses
        ]
        return "\n".join([facts[row_index][step.output], *context, step.instruction])

    for step in steps:
        for _attempt in range(2):
            eligible = [
                i
                for i, row_facts in enumerate(facts)
                if row_facts[step.output] is not None
            ]
            pending = [i for i in eligible if step.output not in responses[i]]
            for i, (output, error) in zip(
                pending,
                _infer_in_batches(model, [build_prompt(step, i) for i in pending]),
            ):
                if output and output.strip():
                    responses[i][step.output] = output
                    errors[i].pop(step.output, None)
                else:
                    errors[i][
                        step.output
                    ] = f"{step.output}: {error or 'the reply was empty'}"
    return [
        {
            **row_responses,
            **dict.fromkeys(row_errors, UNAVAILABLE_MESSAGE),
            "model_errors": "; ".join(row_errors.values()) or None,
        }
        for row_responses, row_errors in zip(responses, errors)
    ]


def _infer_in_batches(
    model: TextModel, texts: list[str | None]
) -> list[_InferenceResult]:
    complete, batch_size = (
        (lambda batch: [model(*batch)], 1)
        if callable(model)
        else (model.complete, model.size)
    )
    return [
        result
        for start in range(0, len(texts), batch_size)
        for result in _call_with_fallback(complete, texts[start : start + batch_size])
    ]


def _call_with_fallback(
    complete: Callable[[list[str | None]], Sequence[str]], texts: list[str | None]
) -> list[_InferenceResult]:
    """Call the model on the whole batch. On failure, retry each text individually to isolate bad inputs."""
    try:
        return [
            (_checked(output), None)
            for output, _ in zip(complete(texts), texts, strict=True)
        ]
    except Exception as error:
        if len(texts) == 1:
            return [(None, repr(error))]
        return [
            result for text in texts for result in _call_with_fallback(complete, [text])
        ]


def _checked(output: object) -> str:
    if not isinstance(output, str):
        raise TypeError(f"the model returned {type(output).__name__}, not text")
    # Text that cannot be encoded as UTF-8, such as a lone surrogate, must fail here rather than in Arrow.
    output.encode()
    return output


def _string_struct(*field_names: str) -> pa.StructType:
    return pa.struct([(name, pa.string()) for name in field_names])


def _model_udf(func: Callable, *output_cols: str) -> Callable[[Column | str], Column]:
    # Mark the UDF as non-deterministic so that the optimizer never duplicates a model call.
    return_type = ", ".join(f"{name} string" for name in output_cols)
    return arrow_udf(func, return_type).asNondeterministic()
