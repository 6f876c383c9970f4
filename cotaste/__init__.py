"""Item-to-item collaborative filtering on Spark, from rating ingestion to recommendation serving."""

from cotaste.operators.matrix import cooccurrence
from cotaste.operators.ratings import usable_ratings
from cotaste.operators.recommendations import recommend, top_items
from cotaste.operators.scoring import Scorer

__all__ = ["Scorer", "cooccurrence", "recommend", "top_items", "usable_ratings"]
__version__ = "0.1.0"
