{servable_history}
