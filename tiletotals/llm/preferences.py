"""Format conversation pairs for preference training. No Python runs on the executors."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiletotals.llm.rows import sanitize_text
from tiletotals.operators.joins import salted_join

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"
PART_KEY = ["conv_id", "part"]
TURNS_PER_PART = 4096
# Replaces a null turn number so that the turn sorts last within its part.
NULL_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns are trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            return F.concat(
                self._header(turn), self._body(turn), F.lit(self.after_turn)
            )

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Build a per-character loss mask for `render`: '1' in trained turn bodies, else '0'."""

        def mask_turn(turn: Column) -> Column:
            mask_char = F.when(turn["role"] == self.trained_role, "1").otherwise("0")
            return F.concat(
                F.repeat(F.lit("0"), F.length(self._header(turn))),
                F.repeat(mask_char, F.length(self._body(turn))),
                F.lit("0" * len(self.after_turn)),
            )

        return F.array_join(F.transform(turns, mask_turn), "")

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.end_of_turn))


CHATML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHATML,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Split conversation pairs into a shared prompt and two masked completions.

    Both inputs have one row per turn, as described in `gather_turns`. See `format_pairs` for the
    output columns. Each side is shuffled once.
    """
    return format_pairs(
        _collect_turns_by_part({"chosen": chosen, "rejected": rejected}, part_turns),
        template,
    )


def gather_turns(
    conversations: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into `conv_id`, `part` and `turns`.

    A conversation becomes one row with `part` 0, unless its turn numbers reach `part_turns`. It is
    then split into one row per range of that size, so no task holds an unbounded conversation.

    Ties on turn number are broken by role and text, and null turn numbers sort last in part 0.
    Turns are deduplicated. A null role becomes 'unknown', a null text becomes empty, and rows with
    a null `conv_id` are dropped. Other columns are ignored.
    """
    return _collect_turns_by_part({"turns": conversations}, part_turns)


def format_pairs(pairs: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format pairs that have one row per `conv_id` and `part`, with a turn array for each side.

    The prompt is the longest common prefix of the `chosen` and `rejected` arrays across all parts.
    Each output row covers one part: `prompt` renders its `n_prompt_turns` shared turns, `chosen`
    and `rejected` render the remaining turns, and `chosen_mask` and `rejected_mask` are their loss
    masks. Masks are built from the turn structure, so delimiters inside a text cannot affect them.
    `status` is 'ok' or the reason the pair is unusable: 'unpaired' (a side has no turns),
    'identical', or 'no_answer' (a completion has no trained turn). Empty input gives empty output.
    """
    compared = pairs.select(
        *PART_KEY, *SIDES, _common_prefix_length().alias("n_common")
    )
    n_prompt = F.when(F.col("part") > F.col("fork_part"), 0).otherwise(
        F.col("n_common")
    )
    # The join keys match the keys the turns were grouped by, which avoids reshuffling the text.
    joined = compared.join(
        _find_divergence_points(compared, template), PART_KEY
    ).withColumn("n_prompt_turns", n_prompt)
    completions = {
        side: F.slice(side, F.col("n_prompt_turns") + 1, F.size(side)) for side in SIDES
    }
    return joined.select(
        *PART_KEY,
        "status",
        "n_prompt_turns",
        template.render(F.slice("chosen", 1, F.col("n_prompt_turns"))).alias("prompt"),
        *[template.render(turns).alias(side) for side, turns in completions.items()],
        *[
            template.mask(turns).alias(f"{side}_mask")
            for side, turns in completions.items()
        ],
    )


def _collect_turns_by_part(tables: dict[str, DataFrame], part_turns: int) -> DataFrame:
    """Collect each table's sorted turns per part, into a column named after that table."""
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    part = F.expr(f"coalesce(greatest(turn, 0) div {part_turns}, 0)").alias("part")
    role = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role")
    turn_number = F.coalesce(
        F.col("turn").cast("bigint"), F.lit(NULL_TURN_SENTINEL)
    ).alias("turn")
    turn = F.struct(turn_number, role, sanitize_text()).alias("said")
    side_dfs = [
        table.filter("conv_id IS NOT NULL").select(
            "conv_id", part, turn, F.lit(name).alias("side")
        )
        for name, table in tables.items()
    ]
    turn_arrays = [
        F.sort_array(F.collect_set(F.when(F.col("side") == name, F.col("said")))).alias(
            name
        )
        for name in tables
    ]
    return reduce(DataFrame.union, side_dfs).groupBy(*PART_KEY).agg(*turn_arrays)


def _common_prefix_length() -> Column:
    """Return the length of the longest common prefix of a row's two turn arrays."""
    is_equal = F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _find_divergence_points(compared: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part with its pair's `status` and `fork_part`, the first part that differs."""

    def turn_position(index: Column) -> Column:
        return F.struct("part", index.alias("index"))

    def find_last_answer(side: str) -> Column:
        indices = F.transform(
            side, lambda turn, i: F.when(turn.role == template.trained_role, i)
        )
        return F.when(
            F.isnotnull(F.array_max(indices)), turn_position(F.array_max(indices))
        )

    sides_differ = F.col("n_common") < F.greatest(*map(F.size, SIDES))
    part_summaries = compared.select(
        "conv_id",
        F.when(sides_differ, turn_position(F.col("n_common"))).alias("fork"),
        *[(F.size(side) > 0).alias(f"has_{side}") for side in SIDES],
        *[find_last_answer(side).alias(f"{side}_answer") for side in SIDES],
    )
    pairs = part_summaries.groupBy("conv_id").agg(
        F.min("fork").alias("fork"),
        (F.bool_or("has_chosen") & F.bool_or("has_rejected")).alias("paired"),
        *[F.max(f"{side}_answer").alias(f"{side}_answer") for side in SIDES],
    )
    status = (
        F.when(~F.col("paired"), "unpaired")
        .when(F.isnull("fork"), "identical")
        .when(F.expr("chosen_answer >= fork AND rejected_answer >= fork"), "ok")
        .otherwise("no_answer")
    )
    statuses = pairs.select(
        "conv_id", F.col("fork.part").alias("fork_part"), status.alias("status")
    )
    return salted_join(compared.select(*PART_KEY), statuses, ["conv_id"], PART_KEY)
