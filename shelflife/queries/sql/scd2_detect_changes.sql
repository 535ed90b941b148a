{detected_changes}
