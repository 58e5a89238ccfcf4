"""Models trained on warehouse data: user preferences, churn and upgrades, segmentation, release years and demand."""
