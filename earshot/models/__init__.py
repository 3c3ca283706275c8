"""Models for reach prediction, word count forecasting, follow recommendations and topic assignment."""
