"""End-to-end plans: model training, validation, selection and scoring with
Spark MLlib, weekly retraining, and incremental maintenance of feature state."""
