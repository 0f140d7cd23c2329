"""Tree ensemble models, hyperparameter tuning and feature importances."""
