"""Build language model prompts and convert completions into fixes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracemend.functions.text import Text, single_line_prefix, is_blank, strip

# Prompt template, maximum error excerpt length, and the prefix for model-generated fixes.
PROMPT_TEMPLATE = (
    'Instruct: You are a terminal error assistant. A user got this error: "{excerpt}". Respond '
    "with ONE concise fix: a shell command or a short explanation under 20 words. Output:"
)
EXCERPT_LENGTH = 600
MODEL_PREFIX = "[LLM] "


def excerpt(text: Text) -> Column:
    """Truncate an error to fit in a prompt. Identical excerpts need only one model call."""
    return strip(single_line_prefix(text, EXCERPT_LENGTH))


def build_prompt(excerpt_text: Text) -> Column:
    """Build the prompt that requests a fix for the excerpt."""
    prefix, suffix = PROMPT_TEMPLATE.split("{excerpt}")
    return F.concat(F.lit(prefix), excerpt_text, F.lit(suffix))


def clean_completion(completion: Text) -> Column:
    """Trim whitespace from the completion, returning null if it is blank."""
    return F.when(~is_blank(completion), strip(completion))


def model_fix(answer: Text) -> Column:
    """Prefix the answer to mark it as model-generated. A null answer stays null."""
    return F.concat(F.lit(MODEL_PREFIX), answer)


def is_model_fix(fix: Text) -> Column:
    """Return whether the fix starts with ``MODEL_PREFIX``, or false if it is null."""
    return F.coalesce(F.startswith(fix, F.lit(MODEL_PREFIX)), F.lit(False))
