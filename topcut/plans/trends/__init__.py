"""Daily, weekly and monthly trends for individual decks and the overall field."""
