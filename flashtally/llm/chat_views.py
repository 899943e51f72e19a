"""Chat training samples from dialogues of any number of speakers.

Every participant's view of a dialogue is a sample of its own: that speaker is
the assistant, all others are users with names, and only the assistant's words
are learnt. A sample is returned as one row per turn, so a dialogue of any
length never has to fit into one task; its text is its segments in turn order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashtally.llm.storage import stored

SYSTEM = "system"
UNNAMED = "unknown"
START, END = "<|im_start|>", "<|im_end|>\n"


def chat_views(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
               text_col: str = "text", system: str = SYSTEM) -> DataFrame:
    """Render each dialogue once per participant.

    Returns ``conv_id, speaker`` (whose view it is), ``turn, role`` (``system``,
    ``user`` or ``assistant``), ``name`` (of a user), ``segment`` (the rendered
    turn) and ``learn_from, learn_to``: the characters of the segment to learn,
    from 0 and without the end, null where nothing is learnt.

    Turns of ``system`` are instructions, seen in every view, and have no view of
    their own; neither have turns without a speaker, which appear as the user
    ``unknown``. A dialogue without participants gives no rows, and neither do turns
    without a conversation id: nothing says which of them belong together. Null text
    counts as empty. Exactly repeated turns count once. Turns that share a number
    follow each other by name, then text. Markers written inside a text are
    broken up, so that no text can end a turn.
    """
    safe = F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"<\|(?=im_(?:start|end)\|>)", "< |")
    said = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.regexp_replace(F.col(speaker_col).cast("string"), r"[\r\n]+|<\|", " ").alias("_by"),
                        safe.alias("_text")).distinct()
    speakers = stored(said.where(F.col("_by").isNotNull() & (F.col("_by") != system))
                      .select("conv_id", F.col("_by").alias("speaker")).distinct(), "speakers")
    role = (F.when(F.col("_by") == F.col("speaker"), "assistant").when(F.col("_by") == system, "system")
            .otherwise("user"))
    name = F.when(F.col("role") == "user", F.coalesce("_by", F.lit(UNNAMED)))
    head = F.concat(F.lit(START), "role", F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("\n"))
    learnt = F.col("role") == "assistant"
    return (stored(said, "turns").join(speakers, "conv_id")
            .withColumn("role", role).withColumn("name", name).withColumn("_head", head)
            .select("conv_id", "speaker", "turn", "role", "name",
                    F.concat("_head", "_text", F.lit(END)).alias("segment"),
                    F.when(learnt, F.length("_head")).alias("learn_from"),
                    F.when(learnt, F.length("_head") + F.length("_text") + len(END) - 1).alias("learn_to")))
