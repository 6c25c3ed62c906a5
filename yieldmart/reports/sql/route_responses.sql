SELECT response_id, feed, outcome FROM {{judged_responses}}
