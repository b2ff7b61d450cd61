"""Models and evaluation metrics for segments, price classes, time to sale and price recommendations."""
