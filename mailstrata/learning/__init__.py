"""Models trained with Spark ML: click propensity, open rate, lapse risk, segmentation and link recommendations."""
