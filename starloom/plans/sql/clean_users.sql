SELECT
    id, email, username, password, phone,
    address.city AS city, address.street AS street, address.number AS number,
    address.zipcode AS zipcode,
    address.geolocation.lat AS geolocation_lat, address.geolocation.long AS geolocation_long,
    name.firstname AS firstname, name.lastname AS lastname
FROM shop_users
