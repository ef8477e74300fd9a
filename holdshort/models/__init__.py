"""Binary classifiers that fit all folds and hyperparameter settings in shared data passes."""
