"""Machine learning models for the job board data. Training and scoring are both distributed."""
