"""Language models used as a fallback for errors that match no rule.

A model is a lightweight, hashable config object that is serialized to the executors. Each executor
calls ``load`` lazily, so the weights are only loaded when a prompt needs them.
"""

import os
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark import SparkFiles


@dataclass(frozen=True)
class GenerationConfig:
    """Generation settings. Defaults to short completions that stop at a new prompt or blank line."""

    max_tokens: int = 80
    stop: tuple[str, ...] = ("Instruct:", "\n\n")
    echo: bool = False


Completer = Callable[[str, GenerationConfig], str | None]


class LanguageModel(Protocol):
    """Model interface. ``str(model)`` is its ID in logs and the answer cache and must be unique."""

    def load(self) -> Completer:
        """Load the model, or raise an error explaining why it is unavailable."""


@dataclass(frozen=True)
class GgufModel:
    """Local weights in the GGUF format, run by the optional package ``llama-cpp-python``.

    ``weights`` is a path that every executor has, or the name of a file sent with ``--files``.
    Set ``spark.task.cpus`` to ``threads``, and allow for the weights in the memory overhead.
    """

    weights: str
    context_tokens: int = 2048
    threads: int = 4

    def __str__(self) -> str:
        return os.path.basename(self.weights)

    def load(self) -> Completer:
        path = (
            self.weights
            if os.path.isabs(self.weights)
            else SparkFiles.get(self.weights)
        )
        if not os.path.isfile(path):
            raise FileNotFoundError(f"no model weights at {self.weights!r}")
        try:
            import llama_cpp
        except ImportError as error:
            raise RuntimeError(
                "the package llama-cpp-python is not installed"
            ) from error

        llm = llama_cpp.Llama(
            path, n_ctx=self.context_tokens, n_threads=self.threads, verbose=False
        )

        def complete(prompt: str, config: GenerationConfig) -> str | None:
            kwargs = asdict(config) | {"stop": list(config.stop)}
            choices = llm.create_completion(prompt, **kwargs)["choices"]
            return next((choice["text"] for choice in choices), None)

        return complete


@dataclass(frozen=True)
class StubModel:
    """A deterministic stub for dry runs that needs no model weights.

    Depending on the prompt length, it raises an error, returns a blank completion or returns a
    whitespace-padded answer, which exercises every fallback path.
    """

    def load(self) -> Completer:
        def complete(prompt: str, config: GenerationConfig) -> str:
            outcome = len(prompt) % 5
            if outcome == 0:
                raise RuntimeError("the stand-in model fails on this prompt")
            return "   " if outcome == 1 else f"  hint {len(prompt)}  "

        return complete


def model_or_stub(model: LanguageModel | None, output: str | None) -> LanguageModel:
    """Return the model, defaulting to a stub only for dry runs that persist no output."""
    if model is None and output is not None:
        raise ValueError("a job that keeps its output needs a model")
    return model or StubModel()
