"""Models for scoring, recommendation, forecasting and segmentation."""
