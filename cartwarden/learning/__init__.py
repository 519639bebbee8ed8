"""Models trained on the order history: scoring, segmentation, forecasting and rule proposals."""
