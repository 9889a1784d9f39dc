from creditloom.cli import main

main()
