"""Survey syncing, questionnaire building and population segmentation on Apache Spark."""
