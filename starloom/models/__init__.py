"""Predictive models: forecasting, churn, segmentation, recommendations and catalogue imputation."""
